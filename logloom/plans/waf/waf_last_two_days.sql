SELECT * FROM waf_log WHERE timestamp BETWEEN TIMESTAMPTZ '2024-03-02 00:00:00+00'
           AND TIMESTAMPTZ '2024-03-04 00:00:00+00'
