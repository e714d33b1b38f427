-- uses: calendar
FROM calendar
