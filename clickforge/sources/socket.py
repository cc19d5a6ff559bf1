"""Text lines from a TCP socket, for demonstrations and operator tooling.

The socket source cannot replay data after a failure, so it suits previews,
not jobs that must count every line.  ``run_with_reconnect`` restarts a query
from its checkpoint when the connection drops, like a receiver that
reconnects.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """UTF-8 lines from ``host:port`` with their arrival time (``line``, ``arrived_at``)."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))


def run_with_reconnect(start: Callable[[], StreamingQuery], attempts: int = 5,
                       wait_seconds: float = 2.0) -> None:
    """Run a query, starting it again from its checkpoint each time it fails.

    ``start`` builds and starts the query (reading the socket anew); after
    ``attempts`` failures in a row the last error is raised.
    """
    failures = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return
        except Exception:
            failures += 1
            if failures >= attempts:
                raise
            time.sleep(wait_seconds)
