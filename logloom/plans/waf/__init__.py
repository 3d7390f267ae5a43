"""Web application firewall (WAF) dashboard and log analysis of rules, clients and attacks."""
