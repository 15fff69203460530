"""A Spark warehouse that turns scraped channel, video and comment feeds into an audited star schema."""
