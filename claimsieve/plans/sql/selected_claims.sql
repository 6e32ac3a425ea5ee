-- Each scored claim once for every saved filter that keeps it.
SELECT filter_id, scored.*
FROM ${scored_amounts} AS scored
JOIN saved_filters
  ON (coalesce(len(employer_ids), 0) = 0 OR list_contains(employer_ids, employer_id))
 AND (is_flagged OR NOT only_flagged)
