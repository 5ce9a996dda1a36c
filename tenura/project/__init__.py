"""Run the jobs from all other packages as one project with a shared configuration."""
