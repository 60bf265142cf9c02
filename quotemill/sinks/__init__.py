"""Writers for sorted text reports and incrementally updated tables."""
