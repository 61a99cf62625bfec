"""Signal filters: features, purged splits, classifiers, calibration and decision tables."""
