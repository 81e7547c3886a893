"""Early-warning analytics for hospital stays, on Spark.

The package turns raw medical records into a study cohort, point-in-time features, a model that
predicts which patients will need the rapid response team within the hour, and ward reports.
"""

from wardsignal.config import Study
from wardsignal.session import build_session
from wardsignal.sources.records import Records, open_records

__all__ = ["Records", "Study", "build_session", "open_records"]
