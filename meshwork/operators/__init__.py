"""DataFrame-to-DataFrame building blocks; each is a Spark plan, nothing runs on the driver."""
