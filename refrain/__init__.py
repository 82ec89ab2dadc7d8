"""refrain: near-duplicate and word-frequency analytics for song-lyrics catalogues on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pipelines the work and nothing but
plan construction runs in Python.

Subpackages:

* ``refrain.functions`` -- column expressions: normalization, tokens, shingles,
  prefix signatures, scores, text-line layouts and SQL function registration.
* ``refrain.operators`` -- table operators: word frequencies, signatures,
  similarity joins, clusters, validation reports, feed merging.
* ``refrain.sources`` -- readers and writers for the stored text layouts
  (song TSV files, signature files, word-count files) and table sinks.
* ``refrain.plans`` -- end-to-end jobs over a folder of tables or files.
* ``refrain.streaming`` -- the same jobs kept current from a stream.
"""

__version__ = "0.1.0"
