WITH gaps AS (
    SELECT agreement_id,
        list_where(
            ['Term', 'TermUnit', 'ExpireDateCalc'], [term IS NULL, term_unit IS NULL, expire_date_calc IS NULL]
        ) AS required,
        list_where(
            ['ExtendedTerm', 'ExtendedTermUnit', 'ExtendedExpDateCalc'],
            [extended_term IS NULL, extended_term_unit IS NULL, extended_exp_date_calc IS NULL]
        ) AS expected,
        list_aggr(required || expected, 'string_agg', ' is missing; ') || ' is missing; ' AS listing
    FROM agreement
)
SELECT 'Agreement' AS area, 'agreement_terms' AS checklist, agreement_id AS record_id,
    if(len(required) > 0, 'FAIL', if(len(expected) > 0, 'CHECK', 'PASS')) AS status,
    coalesce(if(status = 'CHECK', 'Refer to source data: ', '') || listing, 'PASS') AS message
FROM gaps
