SELECT billing_id, pct FROM best
