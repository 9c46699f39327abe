"""gridloom: hourly feature tables from raw grid-market, renewables, weather and equity feeds.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function. Series are identified by key columns, so one plan serves thousands of
zones, hubs, stations and tickers at once; nothing is collected to the driver.
"""

__version__ = "0.1.0"
