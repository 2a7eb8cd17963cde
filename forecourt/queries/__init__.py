"""Named queries over a directory of input tables.

Each query is a function `(spark, data_dir) -> DataFrame`. Queries that wrap a job run it in a scratch
directory and return its output. Queries that can be expressed in SQL have a `.sql` file of the same name
in their package.
"""

from datetime import datetime

# Snapshot time of the stored tables, and end time of the message archives.
STORE_AS_OF = datetime(2023, 11, 8, 16)
FEED_AS_OF = datetime(2023, 11, 11, 18)
