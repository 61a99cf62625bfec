"""Market features derived from bars: indicators, cross-sectional ranks, sentiment and regimes."""
