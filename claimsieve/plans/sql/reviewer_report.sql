SELECT 'worklist' AS panel, filter_id, position, claim_id AS item, amount_text AS value_text,
       flag_reasons
FROM ${filtered_worklists}
UNION ALL
SELECT 'validation', NULL, unnest([1, 2, 3, 4]),
       unnest(['True Positive', 'False Positive', 'Precision', 'Recall']),
       unnest([tp::VARCHAR, fp::VARCHAR,
               format('{:.1f}%', round_even(1000 * tp / greatest(tp + fp, 1), 0) / 10),
               format('{:.1f}%', round_even(1000 * tp / greatest(tp + fn, 1), 0) / 10)]),
       NULL
FROM ${precision_recall}
