SELECT table_name, row_count, count(*)::INT AS evaluated, (count(*) FILTER (success))::INT AS passed,
       (count(*) FILTER (NOT success))::INT AS failed, 100 * avg(success::INT) AS success_percent,
       if(bool_and(success), 'PASSED', 'FAILED') AS status
FROM ({{ plans/quality/quality_rule_results }}) JOIN ({{ plans/quality/table_row_counts }}) USING (table_name)
GROUP BY table_name, row_count
