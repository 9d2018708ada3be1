"""Jobs: identity mapping, app log, behavior, name/number loads, trips and the JSON feed."""
