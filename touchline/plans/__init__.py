"""End-to-end plans: the per-match feature table and the season-totals table,
built as one lazy plan over all leagues."""
