"""Pet-supply chain sales pipeline, from raw point-of-sale lines to statistics and recommendations."""
