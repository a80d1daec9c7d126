"""ML jobs: forecasting, risk scoring, segmentation, recommendations and anomaly detection.

Predictive jobs train only on mart data available before a cutoff date and return actuals
alongside predictions where available, so every run is also a backtest.
"""

from datetime import date

# By default, hold out the last year of the extract.
DEFAULT_CUTOFF = date(2024, 1, 1)
