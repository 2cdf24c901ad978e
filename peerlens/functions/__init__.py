"""Column expressions shared by all jobs. They run in the JVM and never trigger a Spark job."""
