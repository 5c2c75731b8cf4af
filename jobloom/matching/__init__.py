"""Entity resolution and similarity search for listings, vacancies, employers, reposts and comparable jobs."""
