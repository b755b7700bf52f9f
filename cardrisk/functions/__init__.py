"""Column expressions that use only Spark built-ins and don't depend on ANSI mode or time zone."""
