"""Exchange-rate ingestion, analysis and publishing on Apache Spark.

The packages are layered, from lowest to highest:

- ``functions``: column expressions, such as strict date parsing and percentage changes.
- ``operators``: DataFrame transformations.
- ``sources``: input files, the rate service, the warehouse and the reporting database.
- ``plans`` and ``streaming``: workflows that keep stored tables up to date.
- ``jobs``: predefined entry points that take a session and an input table directory.
"""

__version__ = "0.1.0"
