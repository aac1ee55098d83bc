"""Team strength ratings estimated from game results and box scores."""
