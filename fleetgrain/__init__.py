"""Vehicle telematics on Spark: from raw GPS pings to driver features, models and risk scores."""

__version__ = "0.1.0"
