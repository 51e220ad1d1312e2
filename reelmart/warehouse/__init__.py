"""The star schema: dimension, bridge and fact tables, and the analytical views built on them."""
