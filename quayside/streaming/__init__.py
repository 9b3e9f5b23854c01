"""Structured Streaming versions of the loads, for sources that deliver files continuously.

No job uses a watermark, because late data must never be dropped. Row-level state is kept in
partitioned tables, where old date partitions are read only when a late row affects them. The final
tables are therefore independent of micro-batch boundaries, arrival order and restarts.
"""
