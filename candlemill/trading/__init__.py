"""Trade simulation from bars: entry detection, signal gating, exit labelling and position locks."""
