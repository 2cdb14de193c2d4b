"""mixcast: media-mix analytics on Spark.

Weekly revenue, channel spend and controls for many geographic series are
cleaned into a current panel, turned into carryover and saturation features,
fitted per series, and attributed back to channels as contributions, ROI and
budget plans. Every step is a DataFrame transformation keyed by the series id,
so the work spreads over a cluster with the number of series.
"""

from mixcast.schema import CHANNELS, CONTROLS

__all__ = ["CHANNELS", "CONTROLS"]
