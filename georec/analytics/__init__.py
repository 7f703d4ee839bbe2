"""Analytics for places, zones, trips and catalogs, implemented as DataFrame transformations."""
