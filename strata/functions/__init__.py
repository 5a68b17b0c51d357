"""Column expressions: cleansing rules and text-field validation. All are Spark built-ins."""
