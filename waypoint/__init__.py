"""waypoint: funnel analytics for a ride-hailing customer journey on Spark.

The journey runs from app install to signup, ride request, acceptance, pickup,
dropoff, payment and review. Every report is a lazy DataFrame built from
Spark's own functions; nothing is collected to the driver.
"""

from waypoint.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
