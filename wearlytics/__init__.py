"""wearlytics: Spark-native analytics for wearable posture-sensor uploads.

The library reads the files a phone app uploads for each user of a posture
sensor (score points, raw strain/motion samples, app logs, surveys and daily
activity notes) and computes typed tables, time slices, activity blocks,
score summaries, movement scores, histograms, file-quality verdicts, log
searches and per-user roll-ups.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own expressions, windows, joins and aggregates,
so Catalyst plans the work and the cluster runs it.

Sub-packages:

* ``functions`` - column expressions (paths, times, CSV fields, log levels,
  survey domains).
* ``sources``   - typed tables from the line/file tables of the upload store.
* ``operators`` - the analytical operators (summaries, windows, histograms,
  quality, logs, surveys, user roll-ups).
* ``sinks``     - Parquet/CSV/JSON writers and the per-user export.
* ``plans``     - named end-to-end jobs over a folder of input tables.
* ``streaming`` - incremental and streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
