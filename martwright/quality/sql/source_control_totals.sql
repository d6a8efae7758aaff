WITH lines AS (${plans/source_sales_load})
${quality/control_totals}
