"""Column-level building blocks: text matching, dates, exact rounding and scores."""
