SELECT billing_id, gross FROM totals
