SELECT * EXCLUDE (channel_sk) FROM dim_channels
