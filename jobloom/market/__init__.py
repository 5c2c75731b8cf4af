"""Job market analyses beyond the twelve core queries: employers, pay and vacancy lifecycles."""
