WITH weekly AS (
    SELECT date_trunc('week', invoice_date)::DATE AS week_start, track_id, sum(revenue) AS amount
    FROM (${distinct_lines}) JOIN (${distinct_invoices}) USING (invoice_id)
    WHERE track_id IS NOT NULL AND revenue IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY 1, 2
), chart AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY amount DESC, track_id))::INTEGER AS chart_rank
    FROM weekly
    QUALIFY chart_rank <= 10
)
SELECT chart.week_start, chart.chart_rank, chart.track_id,
       chart.amount::DOUBLE AS revenue,
       earlier.chart_rank AS previous_rank,
       count(*) OVER (PARTITION BY chart.track_id ORDER BY chart.week_start) AS weeks_in_chart
FROM chart LEFT JOIN chart earlier ON earlier.track_id = chart.track_id AND earlier.week_start = chart.week_start - 7
