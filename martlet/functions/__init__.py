"""Column expressions. Every function returns a ``pyspark.sql.Column`` evaluated inside the JVM."""
