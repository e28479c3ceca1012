"""Column-level building blocks: cleaning, splitting and classifying words."""
