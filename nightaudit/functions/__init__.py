"""Column expressions. All use Spark built-in functions and are independent of time zone and ANSI mode."""
