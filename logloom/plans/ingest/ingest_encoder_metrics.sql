SELECT * EXCLUDE (feed) FROM metric_points WHERE feed = 'encoder_metrics'
