"""Market-basket mining and loan-risk classification as Spark jobs.

Subpackages:

* ``functions`` -- column expressions (tokenising, indicators, keyed splits, formats)
* ``sources``   -- readers, writers and the shared output folder
* ``operators`` -- DataFrame operators (mining, loan preparation, classifiers, change feeds, sketches)
* ``plans``     -- whole jobs that take a session and a table folder
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
