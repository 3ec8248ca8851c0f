"""Jobs over the project's tables.  Each query function takes a Spark session
and the folder holding the tables, and returns a DataFrame."""
