"""DataFrame-to-DataFrame operators of the feature store. None collects data to
the driver; each is a plan of built-in Spark operators."""
