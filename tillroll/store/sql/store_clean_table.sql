SELECT *, ${name_columns}, ${calendar_columns}
FROM (${store_update_zscore_outliers})
