"""DataFrame operators over deliveries, members, code tables and the tariff target."""
