SELECT 'longest_lived_breeds' AS report, * FROM (
    SELECT breed_name AS item, COLUMNS(* EXCLUDE (breed_name, breed_group))::DOUBLE
    FROM longest_lived_breeds
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'gold_weight_class_summary', * FROM (
    SELECT weight_class AS item, COLUMNS(* EXCLUDE (weight_class))::DOUBLE
    FROM gold_weight_class_summary
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'family_trait_frequency', * FROM (
    SELECT trait AS item, COLUMNS(* EXCLUDE (trait))::DOUBLE FROM family_trait_frequency
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'size_life_span_correlation', * FROM (
    SELECT basis AS item, COLUMNS(* EXCLUDE (basis))::DOUBLE FROM size_life_span_correlation
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))
UNION ALL
SELECT 'group_scorecard', * FROM (
    SELECT breed_group AS item, COLUMNS(* EXCLUDE (breed_group))::DOUBLE FROM group_scorecard
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))
