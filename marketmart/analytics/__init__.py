"""Reports over the star schema: indicators, risk, market and sector views, and macro series."""
