SELECT * EXCLUDE (as_of) FROM past_channel_marts WHERE as_of = (SELECT max(batch_at) FROM feed_batches)
