-- uses: store_test_daily_exact, digital_test_daily_exact, store_pre_test_exact, digital_pre_test_exact
SELECT * FROM store_test_daily_exact
UNION ALL SELECT * FROM digital_test_daily_exact
UNION ALL SELECT * FROM store_pre_test_exact
UNION ALL SELECT * FROM digital_pre_test_exact
