"""tidewater: keyed event-stream and table analytics on Spark.

One set of DataFrame operators serves stored tables and live streams:
typed ingestion of reading lines, filtering, routing and merging,
tumbling / sliding / session / count windows, a shared event-time
watermark with late-row capture and allowed lateness, running per-key
aggregates and state, timers, top-N with retractions, and delivery to
files, topics, databases and key-value stores.
"""

import sys

from pyspark import cloudpickle

from tidewater.session import get_session, shared_dir

# Python functions and stateful processors travel to the executors by value,
# so that any session can run them, whether or not workers have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session", "shared_dir"]
