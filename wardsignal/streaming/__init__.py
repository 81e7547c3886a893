"""Tables maintained incrementally from a stream of chart events.

Events can arrive weeks late, duplicated and out of order, and none may be dropped. These jobs
therefore use no watermarks, and their results are independent of micro-batch boundaries.
"""
