"""Runtime forecasting for compute-cluster jobs, on Spark."""

from runcast.plans.study import Study
from runcast.session import build_session
from runcast.settings import Settings

__all__ = ["Settings", "Study", "build_session"]
