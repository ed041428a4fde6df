"""dimstar: dimensional warehousing and OLAP analytics on Spark DataFrames.

Subpackages:

* ``sources``   - readers for the raw extract tables and the price files
* ``functions`` - column expressions (date keys, bands, unit conversion, formats)
* ``operators`` - DataFrame-to-DataFrame building blocks (star, reports, market, cube)
* ``plans``     - queries and load jobs over an extract folder
* ``streaming`` - incremental loads with Structured Streaming
"""

__version__ = "0.1.0"
