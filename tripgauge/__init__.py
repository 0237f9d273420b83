"""Trip summaries, aggressiveness labels and scoring models for vehicle telemetry, on Spark.

The jobs are in :mod:`tripgauge.plans` and :mod:`tripgauge.streaming`.
"""

from tripgauge.session import build_session
from tripgauge.settings import Boosting, Settings, load_settings

__all__ = ["Boosting", "Settings", "build_session", "load_settings"]
