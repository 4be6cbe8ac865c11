"""Column expressions shared by all jobs. They run in the JVM and are independent of the session time zone."""
