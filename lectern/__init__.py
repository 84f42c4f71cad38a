"""lectern: viewing-figure and subtitle analytics for an online training site, on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``lectern.sources``   -- inline rows, text files, sharded view files and the loaders
  that turn ``a,b`` lines into typed tables;
* ``lectern.functions`` -- column expressions shared by the jobs (word tokens, line
  validation, subtitle cue detection, title cleaning, Java-style number text);
* ``lectern.operators`` -- the analyses: view counts, catalog checks, word statistics,
  subtitle parsing, co-viewing, ranking, approximate summaries and model training;
* ``lectern.streaming`` -- Structured Streaming versions of the ingest and running counts;
* ``lectern.plans``     -- named jobs that read the site's tables from a folder and return
  a result DataFrame, one per report.

Operators never create sessions and never collect data to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
