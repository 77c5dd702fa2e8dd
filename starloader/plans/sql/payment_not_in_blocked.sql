-- Last-batch payment ids not delivered before, under SQL NOT IN semantics.
SELECT DISTINCT payment_id FROM payment WHERE extract_ts = (SELECT max(extract_ts) FROM payment)
AND payment_id NOT IN (SELECT payment_id FROM payment WHERE extract_ts < (SELECT max(extract_ts) FROM payment))
