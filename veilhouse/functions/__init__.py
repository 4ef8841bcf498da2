"""Column expressions that use only Spark built-ins, independent of time zone and ANSI settings."""
