"""clickpath: click-stream session analytics on Spark.

Groups timestamped shop clicks into inactivity sessions and product visits and
reports, per category, session-length medians, users per time-spent bucket and
the products that hold shoppers longest. Every operator is a lazy
``DataFrame -> DataFrame`` transformation planned by Spark.
"""

from clickpath.schema import EVENT_COLUMNS, EVENT_SCHEMA

__all__ = ["EVENT_COLUMNS", "EVENT_SCHEMA"]
