"""Row-level expression builders. They take and return Spark SQL strings, so they compose and run in the JVM."""
