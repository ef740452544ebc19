"""Table operators (``DataFrame -> DataFrame``) built from Spark built-ins."""
