"""Named queries over a folder of parquet tables.

Every public function takes ``(spark, root)`` and returns a lazy DataFrame;
``root`` holds ``<table>.parquet`` files.
"""
