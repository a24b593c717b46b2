-- uses: client_profile
SELECT stylist_tags,
       COUNT(*) AS clients,
       COUNT(*) FILTER (WHERE l12m_num_orders >= 1) AS active_clients,
       CAST(SUM(COALESCE(l12m_net_sales, 0)) AS DECIMAL(18,2)) AS l12m_net_sales,
       COUNT(*) FILTER (WHERE spend_level = 'Tier 1') AS tier_1_clients,
       COUNT(*) FILTER (WHERE spend_level = 'Tier 2') AS tier_2_clients,
       COUNT(*) FILTER (WHERE spend_level = 'Tier 3') AS tier_3_clients
FROM client_profile
GROUP BY stylist_tags
