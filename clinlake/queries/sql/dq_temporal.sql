SELECT claim_id, service_start, service_end,
       CASE WHEN (service_start <= DATE '2025-06-30' AND service_end <= DATE '2025-06-30') IS NOT TRUE
            THEN 'TEMPORAL_VIOLATION' END AS quarantine_reason
FROM claims
