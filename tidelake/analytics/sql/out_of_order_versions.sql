SELECT txn_id, k.updated_at AS kept_updated_at, k.raw_status AS kept_status,
       k.amount AS kept_amount,
       n.updated_at AS newest_updated_at, n.raw_status AS newest_status, n.amount AS newest_amount
FROM current_payments k
JOIN (SELECT DISTINCT ON (txn_id) *
    FROM staged_payments ORDER BY updated_at DESC, recency) n USING (txn_id)
WHERE n.updated_at > k.updated_at
